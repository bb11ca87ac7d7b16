from quiremill.cli import main

main()
