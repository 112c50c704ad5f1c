"""``python -m ledgerfold.llm``: run one corpus report, then show or save its result."""

from ledgerfold.cli import main
from ledgerfold.llm.queries import REPORTS

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
