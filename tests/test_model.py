"""The learned merchant-text classifier meets its accuracy bar on held-in frequent texts."""

from collections import Counter, defaultdict

from spendframe.plans import batch
from spendframe.sources.tables import read_table


def test_frequent_texts_get_their_majority_label(spark, sf_small):
    labelled = read_table(spark, sf_small, "labelled_rows").collect()
    pred = {r.description_clean: r.predicted_category for r in batch.learned_category_model(spark, sf_small).collect()}
    texts = {r.description_clean for r in labelled if r.description_clean is not None}
    assert set(pred) == texts
    seen_labels = {r.category for r in labelled if r.category and r.category.strip()}
    assert set(pred.values()) <= seen_labels
    counts = defaultdict(Counter)
    rows_per_text = Counter(r.description_clean for r in labelled)
    for r in labelled:
        if r.description_clean and r.description_clean.strip() and r.category and r.category.strip():
            counts[r.description_clean][r.category] += 1
    good = total = 0
    for text, n in rows_per_text.items():
        if text is None or n < 5 or not counts[text]:
            continue
        top = max(counts[text].values())
        total += n
        good += n if counts[text][pred[text]] == top else 0
    assert total and good / total >= 0.8
