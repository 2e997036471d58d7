"""Run a corpus job on a data directory and write the result as Parquet."""

import argparse
import inspect

from postpulse.llm import jobs
from postpulse.runtime import build_session, scratch


def main() -> None:
    """Run the selected job, deleting intermediate tables once the result is written."""
    parser = argparse.ArgumentParser(
        prog="python -m postpulse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        parameters = inspect.signature(job).parameters
        if job.__module__ == jobs.__name__ and "data_dir" in parameters:
            subparser = subparsers.add_parser(name, help=job.__doc__)
            subparser.set_defaults(job=job)
            subparser.add_argument("data_dir")
            subparser.add_argument("result", help="a new folder")
            for option in ("tokenizer", "output_dir"):
                if option in parameters:
                    subparser.add_argument(
                        f"--{option.replace('_', '-')}",
                        default=parameters[option].default,
                    )
    options = vars(parser.parse_args())
    job = options.pop("job")
    result_path = options.pop("result")
    spark = build_session()
    with scratch(spark):
        job(spark, **options).write.parquet(result_path)


if __name__ == "__main__":
    main()
