from __future__ import annotations

import hashlib
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from immostat.llm.exact_dedup import DOCUMENT_DUPLICATES_SQL, document_duplicates, drop_duplicates, mark_duplicates
from tests.compare import assert_same_rows


def _same(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def test_marks_equal_texts(odd_docs, odd_rows):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[_same(row[1])].append(row[0])
    marked = mark_duplicates(odd_docs).collect()
    assert len(marked) == len(odd_rows)
    for row in marked:
        ids = groups[_same(row.row.text)]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
        assert row.text_sha256 == hashlib.sha256(_same(row.row.text).encode()).hexdigest()


def test_keeps_one_row_of_each_text(odd_docs, odd_rows):
    kept = drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(_same(r.text) for r in kept.collect()) == sorted({_same(r[1]) for r in odd_rows})


def test_no_rows(no_docs):
    assert mark_duplicates(no_docs).count() == 0


def test_no_python_in_the_plan(odd_docs, capsys):
    mark_duplicates(odd_docs).explain()
    assert "Python" not in capsys.readouterr().out.replace("PythonRDD", "")


def test_documents_match_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(document_duplicates(spark, data_dir), data_dir, DOCUMENT_DUPLICATES_SQL, absolute=0)
