"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

import argparse

from kinfold.llm import queries
from kinfold.session import session_builder

JOBS = {
    "fingerprint": queries.document_fingerprints,
    "duplicates": queries.near_duplicate_classes,
    "archive": queries.archived_pages,
    "lengths": queries.token_length_histogram,
    "languages": queries.document_languages,
    "pack": queries.packed_pieces,
    "pseudonymize": queries.pseudonymized_texts,
    "score": queries.document_scores,
    "mix": queries.source_mix,
    "quality": queries.quality_verdicts,
}


def main() -> None:
    """Run a job and write its result to <output_dir>/<job>.parquet, alongside any archives."""
    parser = argparse.ArgumentParser(prog="python -m kinfold.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.add_argument(
            "input_dir", help="the folder with documents.parquet or pages.parquet"
        )
        subparser.add_argument("output_dir", help="a folder that all executors share")
    args = parser.parse_args()

    spark = session_builder(f"kinfold-{args.job}").getOrCreate()
    job_kwargs = {"output_dir": args.output_dir} if args.job == "archive" else {}
    result_df = JOBS[args.job](spark, args.input_dir, **job_kwargs)
    result_df.write.parquet(f"{args.output_dir}/{args.job}.parquet")


if __name__ == "__main__":
    main()
