"""Run one job through ``spark-submit``; see ``trialdesk/__main__.py`` for the arguments."""

from trialdesk.__main__ import main

if __name__ == "__main__":
    main()
