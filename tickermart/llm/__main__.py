from tickermart.llm.cli import main

main()
