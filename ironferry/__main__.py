from ironferry.cli import main

main()
