"""Lets Python workers import the library from this checkout."""

import os
from pathlib import Path

REPO = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [REPO, os.environ.get("PYTHONPATH")]))
