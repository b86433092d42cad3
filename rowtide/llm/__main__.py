"""Command-line entry point: `python -m rowtide.llm JOB DATA_DIR`."""

from rowtide.cli import main
from rowtide.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
