"""Run one named query from the command line.

    python -m propspark list
    python -m propspark run lift_report /data/tables [--out /data/out/lift] [--show 20]
    python -m propspark run tune_model /data/tables --workspace /models --out /data/out/trials
    python -m propspark run train_model /data/tables --workspace /models --params-from /data/out/trials
    python -m propspark run batch_inference /data/tables --workspace /models --version 7

Jobs that share a ``--workspace`` share its models, versions and run metrics. The
session comes from ``SparkSession.builder`` (so ``spark-submit`` settings apply);
``--local N`` starts a local session with the library's settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from propspark.operators.modeling import TreeParams
from propspark.plans.catalog import all_queries
from propspark.plans.modeling import best_params
from propspark.sources.storage import Workspace


def _options(spark: SparkSession, args: argparse.Namespace) -> dict:
    """The arguments for a query that the command line gives, by parameter name."""
    given = {"name": args.model, "version": args.version, "schema": args.schema}
    if args.workspace:
        given["workspace"] = Workspace(args.workspace)
    if args.params_from:
        given["params"] = best_params(spark.read.parquet(args.params_from))
    elif args.max_depth or args.learning_rate or args.trees:
        usual = TreeParams()
        given["params"] = TreeParams(args.max_depth or usual.max_depth, args.learning_rate or usual.learning_rate,
                                     args.trees or usual.n_estimators)
    return {k: v for k, v in given.items() if v is not None}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="propspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one query over a folder of tables")
    run.add_argument("query")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--local", type=int, help="start a local session with this many cores")
    run.add_argument("--workspace", help="lasting folder of models, versions and run metrics")
    run.add_argument("--model", help="name of the model")
    run.add_argument("--version", type=int, help="version to score with, instead of training one")
    run.add_argument("--schema", help="catalog schema of the tables that the job writes")
    run.add_argument("--params-from", help="folder of a tune_model result whose best parameters are used")
    run.add_argument("--max-depth", type=int)
    run.add_argument("--learning-rate", type=float)
    run.add_argument("--trees", type=int)
    args = parser.parse_args(argv)

    queries = all_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'python -m propspark list'")
    if args.local:
        from propspark.session import local_session

        spark = local_session(args.local)
    else:
        spark = SparkSession.builder.getOrCreate()
    options = _options(spark, args)
    unknown = set(options) - set(inspect.signature(queries[args.query]).parameters)
    if unknown:
        parser.error(f"{args.query} takes no {', '.join(sorted(unknown))}")
    result = queries[args.query](spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
