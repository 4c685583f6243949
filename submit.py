"""Launcher for spark-submit: ``spark-submit submit.py <job> [arguments]``.

The jobs run entirely in the JVM (no Python code reaches the executors), so
only the machine that submits needs the ``loginlens`` package.
"""

import sys

from loginlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
