from starplate.cli import main

main()
