from gaugeworks.cli import main

main()
