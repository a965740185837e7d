from txwatch.cli import main

main()
