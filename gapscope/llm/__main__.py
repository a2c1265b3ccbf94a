"""Command-line interface: ``python -m gapscope.llm JOB --input DIR --output DIR``."""

from gapscope.cli import discover_jobs, main
from gapscope.llm import jobs

if __name__ == "__main__":
    main(
        jobs=discover_jobs(jobs),
        description="Turn a web crawl into training data for language models.",
    )
