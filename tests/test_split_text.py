"""One text file shared among tasks: the records must not depend on the block size."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest
from cadastral.sources.split_text import LEAD_IN, block_ends, state_after

#: Made-up pieces of dump text that join to odd records: stray and doubled quotes,
#: newlines inside quotes, both kinds of line ends and blank lines.
PIECES = ['"', '""', ";", "\n", "\r\n", "\r", "a", "é", "\\", " ", '"x\ny"', '"a""b";', "plain;", '"q;r"\n']


def _plain(text: bytes) -> list[list[str]]:
    lines = io.TextIOWrapper(io.BytesIO(text), encoding="latin-1", newline="")
    return [fields for fields in csv.reader(lines, delimiter=";") if fields]


def _odd_text(seed: int, pieces: int) -> bytes:
    draw = random.Random(seed)
    return "".join(draw.choice(PIECES) for _ in range(pieces)).encode("latin-1")


def test_states_chain_at_every_border():
    for seed in range(300):
        text = _odd_text(seed, 25)
        for border in range(len(text) + 1):
            state = state_after(text[:border])
            if border < len(text):
                assert state_after(LEAD_IN[state] + text[border:]) == state_after(text)
                assert block_ends(text[border:])[state] == state_after(text)
