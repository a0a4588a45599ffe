"""``python -m roadwatch <job> ...``: see :mod:`roadwatch.cli`."""

import sys

from roadwatch.cli import run

run(sys.argv[1:])
