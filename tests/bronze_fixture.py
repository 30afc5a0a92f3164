"""A small bronze store built by the tests: four hourly gzip dump files of March 2026.

All titles and counts are made up for the tests.
"""

from __future__ import annotations

import gzip
import os

GOLDEN_FILES = {
    "day=01/pageviews-20260301-000000.gz": [
        "en Alpha 300 0", "en.m Alpha 200 0", "en Beta 499 0", "en Gamma 1000 0", "en Gap 800 0",
        "en Template:Cite 10 0", "en User_talk:Ann 10 0", "de Alpha 9000 0", "en.b Alpha 9000 0",
        "en Main_Page 9000 0", "en Main_Page_(film) 40 0", "en Special:Search 9000 0", "en - 9000 0",
        "en -ism 40 0",
    ],
    "day=01/pageviews-20260301-010000.gz": ["en Gamma 500 0"],
    "day=02/pageviews-20260302-000000.gz": ["en Alpha 1000 0", "en Beta 5000 0", "en Gamma 750 0", "en New 1000 0"],
    "day=03/pageviews-20260303-000000.gz": ["en Alpha 0 0", "en Beta 5000 0", "en Gamma 1500 0", "en Gap 2000 0"],
}


def write_bronze(root: str, files: dict[str, list[str]], year: int = 2026, month: int = 3) -> str:
    """Writes ``files`` under ``root/bronze/year=/month=/`` and returns the bronze folder."""
    bronze = os.path.join(root, "bronze")
    for rel, lines in files.items():
        path = os.path.join(bronze, f"year={year:04d}", f"month={month:02d}", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return bronze


# date, title, views, prev, abs_change, growth pct, score, volume rank, growth rank, score rank
GOLDEN_GOLD = [
    ("2026-03-01", "Gamma", 1500, None, None, 0.0, None, 1, 3, 3),
    ("2026-03-01", "Gap", 800, None, None, 0.0, None, 2, 4, 4),
    ("2026-03-01", "Alpha", 500, None, None, 0.0, None, 3, 1, 1),
    ("2026-03-01", "Beta", 499, None, None, 0.0, None, 4, 2, 2),
    ("2026-03-01", "Template:Cite", 10, None, None, 0.0, None, 5, 5, 5),
    ("2026-03-01", "User_talk:Ann", 10, None, None, 0.0, None, 6, 6, 6),
    ("2026-03-02", "Beta", 5000, 499, 4501, 0.0, 38336.7867, 1, 2, 1),
    ("2026-03-02", "Alpha", 1000, 500, 500, 100.0, 3454.3774, 2, 1, 2),
    ("2026-03-02", "New", 1000, None, None, 0.0, None, 3, 3, 4),
    ("2026-03-02", "Gamma", 750, 1500, -750, -50.0, -4966.0542, 4, 4, 3),
    ("2026-03-03", "Beta", 5000, 5000, 0, 0.0, 0.0, 1, 4, 4),
    ("2026-03-03", "Gap", 2000, 800, 1200, 150.0, 9121.6828, 2, 1, 1),
    ("2026-03-03", "Gamma", 1500, 750, 750, 100.0, 5485.4151, 3, 2, 2),
    ("2026-03-03", "Alpha", 0, 1000, -1000, 0.0, 0.0, 4, 3, 3),
]
