"""Plain-Python statements of the delivered-file rules, used as independent statements of the expected results in tests."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

from immostat.schemas import SALE_FIELDS


def normalise_name(name: str) -> str:
    return name.lower().replace(" ", "_").strip()


def split_line(text: str) -> list[str]:
    return next(csv.reader([text]))


def parse_files(rows):
    """rows: iterable of (file_name, line_no, delivered_at, line).

    Returns (parsed, skipped, blank, headers): parsed maps (file, line_no) to the
    eight fields, skipped maps (file, line_no) to (text, n_fields, header_fields).
    """
    files = defaultdict(list)
    for f, n, at, line in rows:
        files[f].append((n, at, line))
    parsed, skipped, blank, headers = {}, {}, defaultdict(int), {}
    for f, lines in files.items():
        lines.sort()
        head = [l for n, _, l in lines if n == 1]
        names = [normalise_name(x) for x in split_line(head[0].removesuffix("\r"))] if head else None
        headers[f] = names
        for n, at, line in lines:
            if n == 1:
                continue
            text = line.removesuffix("\r")
            if text == "":
                blank[f] += 1
                continue
            values = split_line(text)
            if names is None or len(values) > len(names):
                skipped[(f, n)] = (text, len(values), None if names is None else len(names))
                continue
            rec = {}
            for name in SALE_FIELDS:
                if name in names and names.index(name) < len(values):
                    v = values[names.index(name)]
                    rec[name] = v if v != "" else None
                else:
                    rec[name] = None
            parsed[(f, n)] = rec
    return parsed, skipped, blank, headers


PLAIN_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if PLAIN_DECIMAL.fullmatch(t) else None


def postal(text):
    if text is None:
        return None
    head = text.split(".")[0]
    return head.zfill(5) if len(head) < 5 else head


def kept(rec) -> bool:
    cp = postal(rec["code_postal"])
    if rec["type_local"] != "Appartement" or rec["nature_mutation"] != "Vente" or cp is None:
        return False
    if not (re.fullmatch(r"[0-9]{5}", cp) and 75001 <= int(cp) <= 75020):
        return False
    area, price = number(rec["surface_reelle_bati"]), number(rec["valeur_fonciere"])
    return area is not None and 9 <= area <= 500 and price is not None and price > 10000


def iso_date(text):
    import datetime as dt

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def year(text):
    d = iso_date(text)
    return None if d is None else d.year
