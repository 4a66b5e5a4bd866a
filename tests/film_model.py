"""A plain-Python model of the film job, row by row, used as the expected result in tests.

It restates the job's rules directly with Python's ``re`` module (the dialect
the text grammar was written in) and the standard library, over small tables
loaded whole with pyarrow.  It is deliberately naive: loops and dicts, no
Spark, so that a disagreement points at the Spark plan.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

ALT = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn", "Japanese",
    "Literally", "Mandarin", "McCune–Reischauer", "Original title", "Polish", "Revised Romanization", "Romanized",
    "Russian", "Simplified", "Traditional", "Yiddish",
]
SYN = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
}
LISTS = {
    "language": "Language", "country": "Country", "distributor": "Distributor", "producers": "Producer(s)",
    "director": "Director", "starring": "Starring", "cinematography": "Cinematography", "editors": "Editor(s)",
    "writers": "Writer(s)", "composers": "Composer(s)", "based_on": "Based on",
    "production_companies": "Production company(s)",
}
ABSENT = object()

S = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
G = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
MONTH = "(January|February|March|April|May|June|July|August|September|October|November|December)"
MONTHS = MONTH.strip("()").split("|")
DATES = rf"{MONTH}\s([123]\d),\s(\d{{4}})|(\d{{4}}).([01]\d).([123]\d)|{MONTH}\s(\d{{4}})|(\d{{4}})"
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


# ------------------------------------------------------------------ values

def flat(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list) and all(isinstance(x, str) for x in v):
        return " ".join(v)
    return None


def item_text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (int, float)):
        return json.dumps(x)
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def as_list(v):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, list):
        return [item_text(x) for x in v]
    return [item_text(v)]


def as_str(v):
    return v if isinstance(v, str) else None


def money(text, cites=False):
    if text is None:
        return None, "missing"
    t = re.sub(r"\$.*[-—–](?![a-z])", "$", text)
    if cites:
        t = re.sub(r"\[\d+\]\s*", "", t)
    m = re.search(f"({S})|({G})", t, flags=re.IGNORECASE)
    if not m:
        return None, "unmatched"
    if m.group(1):
        num = re.search(r"\d+\.?\d*", m.group(1)).group(0)
        scale = 9 if "b" in m.group(1).lower() else 6
        if not num.isascii():
            return None, "invalid"
        return float(Decimal(num).scaleb(scale)), "ok"
    rest = re.sub(r"[$,\s]", "", m.group(2))
    if not re.fullmatch(r"[0-9]+(\.[0-9]*)?", rest):
        return None, "invalid"
    return float(rest), "ok"


def release_date(text):
    if text is None:
        return None, "missing"
    m = re.search(DATES, text)
    if not m:
        return None, "unmatched"
    g = m.groups()
    if g[0]:
        y, mo, d = g[2], MONTHS.index(g[0]) + 1, g[1]
    elif g[3]:
        y, mo, d = g[3], g[4], g[5]
    elif g[6]:
        y, mo, d = g[7], MONTHS.index(g[6]) + 1, 1
    else:
        y, mo, d = g[8], 1, 1
    try:
        if not (str(y).isascii() and str(mo).isascii() and str(d).isascii()):
            raise ValueError
        return dt.date(int(y), int(mo), int(d)), "ok"
    except ValueError:
        return None, "invalid"


def running_time(text):
    if text is None:
        return None, "missing"
    m = re.search(DURATION, text)

    def num(s):
        return float(s) if s else 0.0

    if not m:
        return 0.0, "unmatched"
    if m.group(1):
        return num(m.group(1)) * 60 + num(m.group(2)), "ok"
    return num(m.group(3)), "ok"


def film_id(link):
    if not isinstance(link, str):
        return None
    m = re.search(r"tt\d{7}", link)
    return m.group(0) if m else None


# ------------------------------------------------------------------ wiki

def records(folder):
    return [(r["ord"], json.loads(r["record"])) for r in load(folder, "wiki_records")]


def is_film(rec):
    return ("Director" in rec or "Directed by" in rec) and "imdb_link" in rec and "No. of episodes" not in rec


def canonical(rec):
    out = {k: v for k, v in rec.items() if k not in ALT}
    alt = {k: v for k, v in rec.items() if k in ALT}
    if alt:
        out["alt_titles"] = alt
    for target, keys in SYN.items():
        present = [k for k in keys if k in rec]
        for k in keys:
            out.pop(k, None)
        if present:
            out[target] = rec[present[0]]
    return out


def dedup(recs):
    best = {}
    for o, rec in sorted(recs, key=lambda x: x[0]):
        best.setdefault(film_id(rec.get("imdb_link")), (o, rec))
    return list(best.values())


def clean_wiki(folder, recs=None):
    recs = recs if recs is not None else records(folder)
    films = [(o, canonical(r)) for o, r in recs if is_film(r)]
    kept_rows = dedup(films)
    n = len(kept_rows)

    def kept(key):
        nulls = sum(1 for _, r in kept_rows if r.get(key) is None)
        return nulls < 0.9 * n

    out = []
    for o, r in kept_rows:
        row = {"ord": o, "imdb_id": film_id(r.get("imdb_link"))}
        for k in ("url", "imdb_link", "title"):
            row[k] = as_str(r.get(k)) if kept(k) else None
        row["box_office"] = money(flat(r.get("Box office")))[0] if kept("Box office") else None
        row["budget"] = money(flat(r.get("Budget")), cites=True)[0] if kept("Budget") else None
        row["release_date"] = release_date(flat(r.get("Release date")))[0] if kept("Release date") else None
        rt = as_list(r.get("Running time", ABSENT))
        row["running_time"] = running_time(" ".join(x for x in rt if x is not None) if rt is not None else None)[0] if kept("Running time") else None
        for out_name, key in LISTS.items():
            row[out_name] = as_list(r.get(key, ABSENT)) if kept(key) else None
        out.append(row)
    return out


# ------------------------------------------------------------------ catalog

DECIMAL_TEXT = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def number(text):
    if text is None or not DECIMAL_TEXT.fullmatch(text):
        return None
    try:
        return float(text.strip())
    except ValueError:
        return None


def clean_catalog(folder):
    out = []
    for r in load(folder, "film_catalog"):
        if r["adult"] != "False":
            continue
        row = {k: v for k, v in r.items() if k != "adult"}
        row["budget"] = int(r["budget"])
        row["id"] = int(r["id"]) if r["id"] is not None else None
        if r["popularity"] is not None and not DECIMAL_TEXT.fullmatch(r["popularity"]):
            raise ValueError(f"malformed popularity: {r['popularity']}")
        row["popularity"] = float(r["popularity"]) if r["popularity"] is not None else None
        row["release_date"] = dt.date.fromisoformat(r["release_date"]) if r["release_date"] is not None else None
        row["video"] = r["video"] == "True"
        for k in ("runtime", "revenue", "vote_average"):
            row[k] = number(r[k])
        vc = number(r["vote_count"])
        row["vote_count"] = int(vc) if vc is not None else None
        out.append(row)
    return out


# ------------------------------------------------------------------ reconciliation

def matched(wiki, catalog):
    by_id = defaultdict(list)
    for c in catalog:
        by_id[c["imdb_id"]].append(c)
    return [(w, c) for w in wiki for c in by_id.get(w["imdb_id"], [])]


def conflict(w, c):
    a, b = w["release_date"], c["release_date"]
    return a is not None and b is not None and a > dt.date(1996, 1, 1) and b < dt.date(1965, 1, 1)


def fill(primary, fallback):
    return fallback if primary == 0 else primary


def movies(folder):
    rows = []
    for w, c in matched(clean_wiki(folder), clean_catalog(folder)):
        if conflict(w, c):
            continue
        rows.append({
            "imdb_id": w["imdb_id"], "kaggle_id": c["id"], "title": c["title"], "original_title": c["original_title"],
            "tagline": c["tagline"], "belongs_to_collection": c["belongs_to_collection"], "wikipedia_url": w["url"],
            "imdb_link": w["imdb_link"], "runtime": fill(c["runtime"], w["running_time"]),
            "budget": fill(c["budget"], w["budget"]), "revenue": fill(c["revenue"], w["box_office"]),
            "release_date": c["release_date"], "popularity": c["popularity"], "vote_average": c["vote_average"],
            "vote_count": c["vote_count"], "genres": c["genres"], "original_language": c["original_language"],
            "overview": c["overview"], "spoken_languages": c["spoken_languages"], "country": w["country"],
            "production_companies": c["production_companies"], "production_countries": c["production_countries"],
            **{k: w[k] for k in ("distributor", "producers", "director", "starring", "cinematography", "editors",
                                  "writers", "composers", "based_on")},
        })
    return rows


def rating_name(v):
    return "rating_" + f"{v:.1f}".replace(".", "_")


def rating_counts(folder):
    """(movieId, rating) -> count of non-null users, over rows with both keys non-null."""
    counts = Counter()
    for r in load(folder, "film_ratings"):
        if r["movieId"] is None or r["rating"] is None:
            continue
        counts[(r["movieId"], r["rating"])] += 0 if r["userId"] is None else 1
    return counts


def movies_with_ratings(folder):
    counts = rating_counts(folder)
    values = sorted({v for _, v in counts})
    out = []
    for m in movies(folder):
        row = dict(m)
        for v in values:
            row[rating_name(v)] = counts.get((m["kaggle_id"], v), 0)
        out.append(row)
    return out
