"""CLI entry point for the training data jobs: ``python -m opsflow.llm JOB``."""

from opsflow.cli import main

if __name__ == "__main__":
    main(modules=["opsflow.llm.jobs"])
