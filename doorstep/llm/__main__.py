from doorstep.cli import main
from doorstep.llm.queries import JOBS

main(jobs=JOBS)
