from boardwatch.cli import main
from boardwatch.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
