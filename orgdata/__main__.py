from orgdata.cli import main

main()
