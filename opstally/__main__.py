from opstally.cli import main

main()
