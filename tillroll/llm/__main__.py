"""Run a corpus job by name: `python -m tillroll.llm NAME --data DIR`. Omit NAME to list jobs."""

from tillroll.jobs import get_module_jobs, main
from tillroll.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
