from deskledger.cli import main

main()
