from leaguelens.cli import main

main()
