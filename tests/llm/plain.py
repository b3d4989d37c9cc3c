"""Plain-Python versions of the text rules, run text by text."""

import re


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text, size):
    words = word_list(folded(text))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) or frozenset([tuple(words)] if words else [])


def similar(x, y, percent=80):
    return bool(x and y) and 100 * len(x & y) >= percent * len(x | y)
