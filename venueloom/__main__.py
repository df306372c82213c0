from venueloom.cli import main

main()
