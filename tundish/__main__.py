from tundish.cli import main

main()
