"""Run a job from the command line or through ``spark-submit``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from millwright.plans.catalog import JOBS, run_job
from millwright.session import build_session
from millwright.sources.stored import JobOutput


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, or list all jobs if none is given."""
    parser = argparse.ArgumentParser(
        prog="millwright", description="Run a job. Without one, list them all."
    )
    parser.add_argument("job", nargs="?", choices=JOBS, metavar="JOB")
    parser.add_argument("data_dir", nargs="?", help="the folder that holds the tables")
    parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="NAME=VALUE",
        help="job options, as text or JSON",
    )
    parser.add_argument(
        "--output",
        help="the folder for the result and the job's other tables; else rows are shown",
    )
    args = parser.parse_intermixed_args(argv)
    if args.job is None:
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return
    if args.data_dir is None:
        parser.error("a job needs the folder that holds the tables")
    spark = build_session(f"millwright {args.job}")
    result = run_job(spark, args.job, args.data_dir, args.output, **dict(args.options))
    if args.output:
        JobOutput(spark, args.output).publish("result", result)
    else:
        result.show()


if __name__ == "__main__":
    main()
