"""Run one corpus job on a folder of Parquet tables, and write its result to a new folder."""

import argparse
from collections.abc import Sequence

from tillhouse.llm.decontamination import benchmark_contamination
from tillhouse.llm.jaccard import near_duplicate_classes
from tillhouse.llm.language_model import language_model_scores
from tillhouse.llm.line_dedup import deduplicated_lines
from tillhouse.llm.packing import packed_documents
from tillhouse.llm.quality import document_quality
from tillhouse.llm.revisits import archived_pages
from tillhouse.llm.threshold_search import nearest_embeddings
from tillhouse.runtime.session import build_session

JOBS = (
    archived_pages,
    benchmark_contamination,
    deduplicated_lines,
    document_quality,
    language_model_scores,
    near_duplicate_classes,
    nearest_embeddings,
    packed_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "--data", required=True, help="the folder of the corpus's tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
