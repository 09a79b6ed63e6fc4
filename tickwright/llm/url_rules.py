"""Judges page addresses by wildcard rules, all simulated at once with bit operations.

Each rule's literal characters take one bit each in a row of 64-bit words. A
bit is set while the address read so far can end there. One character moves
all rules of all addresses of a batch: a shift for literals, a mask for
wildcards that may take the character.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.session import ship_package

#: (host and path, verdict): holds for the host and its subdomains, and paths that start so.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
#: Hosts to refuse where no site rule fits. ``*`` is any run without a slash, ``**`` any run.
REFUSED = ("*casino**", "*pills**", "*spam**")


class GlobSet:
    """Wildcard patterns over bytes as one bit-parallel automaton."""

    def __init__(self, globs: Sequence[str]) -> None:
        advance, loop, self.start, self.final = [], [], [], []
        for glob in globs:
            self.start.append(len(advance))
            advance.append(None)
            loop.append(0)
            for part in re.findall(r"\*\*|\*|[^*]+", glob):
                if part[0] == "*":
                    loop[-1] = max(loop[-1], len(part))
                    continue
                for byte in part.encode():
                    advance[-1] = byte
                    advance.append(None)
                    loop.append(0)
            self.final.append(len(advance) - 1)
        words = len(advance) // 64 + 1
        self.advance, self.loop = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        for bit, (byte, kind) in enumerate(zip(advance, loop, strict=True)):
            word, one = bit // 64, np.uint64(1) << np.uint64(bit % 64)
            if byte is not None:
                self.advance[byte, word] |= one
            if kind:
                self.loop[:, word] |= one
            if kind == 1:
                self.loop[ord("/"), word] &= ~one
        self.first = np.zeros(words, np.uint64)
        for bit in self.start:
            self.first[bit // 64] |= np.uint64(1) << np.uint64(bit % 64)

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """For each text (row) and pattern (column), whether the pattern fits the whole text."""
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        order = np.argsort([-len(x) for x in data], kind="stable")
        sizes = np.array([len(data[i]) for i in order], dtype=np.int64)
        joined = np.frombuffer(b"".join(data[i] for i in order), np.uint8)
        begins = np.cumsum(sizes) - sizes
        state = np.tile(self.first, (len(data), 1))
        for at in range(int(sizes[0]) if len(sizes) else 0):
            active = int(np.searchsorted(-sizes, -at, "left"))
            chars, now = joined[begins[:active] + at], state[:active]
            moved = now & self.advance[chars]
            carried = np.zeros_like(moved)
            carried[:, 1:] = moved[:, :-1] >> np.uint64(63)
            state[:active] = (moved << np.uint64(1)) | carried | (now & self.loop[chars])
        out = np.zeros((len(data), len(self.final)), dtype=bool)
        for k, bit in enumerate(self.final):
            out[order, k] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return out


def judged_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES, refused: Sequence[str] = REFUSED) -> DataFrame:
    """``pages`` (with url) and each address's host, path, the rule that decides, and the verdict, allow or block.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end,
    A-Z in lower case; the path from there to ``?``, ``#`` or the end. A null
    address, or one without ``://``, has both empty. Of the rules that fit,
    the longest decides, the first of equally long ones. Where none does, rule
    is null and the verdict block if the host is refused, else allow. Columns
    of these names are replaced; repeated rows are judged alike.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: -len(r[0]))
    known = GlobSet([f"*.{site}**" for site, _ in ranked] + list(refused))

    @F.pandas_udf("int")
    def first_match(address: pd.Series) -> pd.Series:
        fits = known.matches(address.tolist())
        return pd.Series(np.where(fits.any(axis=1), fits.argmax(axis=1), -1).astype(np.int32))

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(F.col("url"), F.lit(""))
    out = pages.withColumns({"host": F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), upper, lower),
                             "path": F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)})
    out = out.withColumn("verdict", first_match(F.concat(F.lit("."), "host", "path")))
    names, verdicts = F.array(*(F.lit(s) for s, _ in ranked)), F.array(*(F.lit(v) for _, v in ranked))
    hit = F.col("verdict")
    site = hit.between(0, len(ranked) - 1)
    return out.withColumns({"rule": F.when(site, F.get(names, hit)),
                            "verdict": F.when(site, F.get(verdicts, hit)).when(hit >= len(ranked), "block").otherwise("allow")})
