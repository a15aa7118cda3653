from scorewell.cli import main

main()
