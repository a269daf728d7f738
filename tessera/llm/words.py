"""Splitting texts into words, and remembering what was worked out per word."""

from __future__ import annotations

import re
from collections.abc import Callable

#: A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

find_words = re.compile(WORD_PATTERN).findall

#: Lower-cases A-Z and nothing else.
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


class Memo(dict):
    """``memo[key]`` is ``make(key)``, worked out once while the memo has room.

    Running text repeats its words, so most look-ups are one dictionary access. A
    full memo starts again empty, which bounds a task's memory."""

    def __init__(self, make: Callable, room: int = 400_000):
        super().__init__()
        self.make, self.room = make, room

    def __missing__(self, key):
        if len(self) >= self.room:
            self.clear()
        value = self[key] = self.make(key)
        return value
