"""Plain versions of the corpus operators, one document after the other, and texts to try them on."""

from __future__ import annotations

import hashlib
import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, span long, bucket string, page string, secrets string, distance string"


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def texts(seed: int, count: int = 120) -> dict[int, str | None]:
    """Made-up documents: random words with copied passages, near-copies, repeated patterns and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé語ß", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(size: int) -> list[str]:
        return rng.choices(vocabulary, k=size)

    passages = [prose(rng.randint(40, 160)) for _ in range(6)]
    found: dict[int, str | None] = {}
    for i in range(count):
        words = prose(rng.randint(0, 150))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 30)
            words[len(words) // 2:len(words) // 2] = passage[cut:] if rng.random() < 0.5 else passage
        text = "".join(w + rng.choice([" ", " ", " ", "\n", "\t ", " "]) for w in words)
        if i % 7 == 3:  # a near-copy of an earlier text
            words = (found[rng.randrange(i)] or "").split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        found[i] = text
    odd = [None, "", "  \n\t ", "one", "one two three four", "One two three FOUR", "-" * 1500, "ab " * 700, "x" * 99, "x" * 100, "x" * 101,
           "abc" * 400, "ab " * 51, "a\r\nb\r\n" * 60, "word " * 49, "word " * 50, found[1], found[2], " ".join(passages[0] * 3)]
    return found | dict(enumerate(odd, count)) | {-5: " ".join(passages[1])}


def rows(found: dict[int, str | None]) -> list[tuple]:
    """Rows with further columns, whose names the operators use themselves; one row comes twice and one has no id."""
    out = [(i, text, "en" if i % 3 else None, f"site{i % 4}" if i % 5 else None, len(text or ""), "x", 1, "y", "z", "s", "d") for i, text in found.items()]
    return [*out, out[3], (None, "no id " * 60, *out[0][2:])]


def without_repeated_strings(found: dict[int, str | None], length: int) -> dict[int, tuple]:
    """Size, removed bytes, removed runs and digest of the rest."""
    seen, out = set(), {}
    for i in sorted(found):
        data = (found[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept)
    return out


def without_repeated_passages(found: dict[int, str | None], length: int) -> dict[int, tuple]:
    """Words, removed words and digest of the rest."""
    first, out = {}, {}
    for i in sorted(found):
        words = WORD.findall(found[i] or "")
        gone = [False] * len(words)
        for at in range(len(words) - length + 1):
            if first.setdefault(tuple(words[at:at + length]), i) < i:
                gone[at:at + length] = [True] * length
        out[i] = len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return out


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def near_copy_groups(found: dict[int, str | None], percent: int, size: int = 5) -> dict[int, tuple]:
    """Shingles and the smallest id that links lead to."""
    sets = {i: shingles(text, size) for i, text in found.items()}
    group = {i: i for i in found}
    for a in sorted(found):
        for b in found:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in found}


def statistics(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = {w for w in windows if windows.count(w) > 1}
    repeated = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and stop of the known forms, by start and then kind."""
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    forms = [("assign", assign, 1, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern, group, least) in enumerate(forms)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(kind, start, stop) for start, _, stop, kind in sorted(spans)]
