"""Words used with a keyword in one sense, with punctuation split off, against plain counts."""

from __future__ import annotations

from collections import Counter

from textlens.plans import jobs
from textlens.plans.reports import ReportSpec, co_occurrence

# Made-up messages in which a word stands at the end of sentences and inside them.
MESSAGES = [
    ("u1", "The bank was great! River bank, great."), ("u2", "great bank by the river"), ("u2", "my bank took money. money"),
    ("u3", "a bank; great river?"), (None, "bank river great :)"), ("u4", "no such word"), ("u5", None),
]


def test_a_word_counts_the_same_at_a_sentence_end(spark):
    records = spark.createDataFrame([(str(i), u, t) for i, (u, t) in enumerate(MESSAGES)], "record_id string, user_id string, text string")
    vectors = spark.createDataFrame([("river", [1.0, 0.0]), ("great", [0.9, 0.1]), ("money", [0.0, 1.0]), ("water", [1.0, 0.1])], "word string, vec array<double>")
    spec = ReportSpec(
        analysis="co_occurrence", keywords=["bank", "regex:bank"], context_words=["water"], time_division=None, freq_limit=1, users_limit=0,
        drop_bad=False, split_punctuation=True, stop=["the"],
    )
    found = {r["term"]: (r["freq"], r["users"]) for r in co_occurrence(records, spec, vectors).collect()}
    close = [("u1", "bank was great !"), ("u1", "river bank , great"), ("u2", "great bank by river"), ("u3", "a bank ; great river ?"), (None, "bank river great :)")]
    freq = Counter(w for _, s in close for w in s.split())
    users = {w: len({u for u, s in close if u and w in s.split()}) for w in freq}
    assert found == {w: (n, users[w]) for w, n in freq.items()}


def test_report_on_the_first_request_with_context(spark, sf001, tmp_path):
    found = jobs.disambiguated_cooccurrence(spark, sf001, least=1, out_root=str(tmp_path)).collect()
    assert found and all(r["freq"] >= r["users"] >= 1 for r in found)
    assert not [r["term"] for r in found if len(r["term"]) > 1 and r["term"][-1] in "!?,;"]
