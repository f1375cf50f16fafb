from stayledger.cli import main
from stayledger.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
