"""Entry point for ``python -m pointscope``."""

from pointscope.cli import main

if __name__ == "__main__":
    main()
