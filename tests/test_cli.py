"""The command-line entry runs a path-to-path count in the current session."""

from __future__ import annotations

import glob
import os

import pytest

from lexicount.__main__ import main


def test_count_command(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "x.txt"), "w", encoding="utf-8") as fh:
        fh.write("b a\na a c\n")
    out = os.path.join(scratch, "out")
    assert main(["count", src, out, "--mode", "raw"]) == 0
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert text == "a\t3\nb\t1\nc\t1\n"


def test_count_command_refuses_its_own_input(spark, scratch):
    with pytest.raises(ValueError):
        main(["count", scratch, scratch])
