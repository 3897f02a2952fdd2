"""Small made-up texts for the text operators, with the odd rows every operator must take."""

from __future__ import annotations

import random
import re

ODD = ["", None, " ", "\n", "x", "  x\n\n", "123 — !!", "é", "x" * 3000, "\n\n a\tb \r\n"]


def prose(seed: int, n: int, syllables: str = "ka lo mi ren tus ban ed or sil") -> str:
    """n invented words, capitalised and punctuated here and there."""
    draw, parts = random.Random(seed), syllables.split()
    words = ["".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if draw.random() < 0.1 else w for w in words)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
