from ironferry.cli import discover_jobs, main
from ironferry.llm import jobs

main(available=discover_jobs([jobs]), about=jobs.__doc__)
