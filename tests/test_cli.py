"""The command line lists every job of the catalogue."""

from __future__ import annotations

import contextlib
import io

from tidewatch.__main__ import main
from tidewatch.plans.catalog import all_jobs


def test_cli_lists_jobs():
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        main(["--list"])
    listed = buffer.getvalue().split()
    assert listed == list(all_jobs()) and len(listed) >= 89
