import random
import re
from collections import Counter

import pytest

from shopstream.operators import lookalikes
from shopstream.operators.lookalikes import spam_lookalikes
from shopstream.plans.reviews import spam_lookalike_reviews
from shopstream.schemas import REVIEWS, SPAM_LABELS
from tests.tables import make_df, review, collect_sorted_rows, read_table_rows


def words(text):
    return frozenset(word.lower() for word in re.findall("[A-Za-z0-9]+", text or ""))


def assert_equals_brute_force(actual_rows, texts, spam_by_id):
    spam_tokens_by_id = {
        label_id: words(text)
        for label_id, text in spam_by_id.items()
        if len(words(text)) >= 5
    }
    expected_matches = {}
    for text in set(texts):
        tokens = words(text)
        jaccard_scores = {
            label_id: len(tokens & spam_tokens) / len(tokens | spam_tokens)
            for label_id, spam_tokens in spam_tokens_by_id.items()
        }
        if len(tokens) >= 5 and max(jaccard_scores.values()) >= 0.8:
            expected_matches[text] = jaccard_scores

    counts = Counter(texts)
    assert len({row[0] for row in actual_rows}) == len(actual_rows) > 0
    for text, review_count, label_id, similarity in actual_rows:
        assert review_count == counts[text]
        assert similarity == expected_matches[text][label_id] >= 0.8
    assert expected_matches.keys() == {row[0] for row in actual_rows}


def test_spam_lookalike_reviews(spark, medium_shop, odd_shop):
    for data_dir in (medium_shop, odd_shop):
        texts = [
            row["review_text"] for row in read_table_rows(data_dir, "item_reviews")
        ]
        label_rows = read_table_rows(data_dir, "moderated_reviews")
        spam_by_id = {
            row["label_id"]: row["review_text"] for row in label_rows if row["is_spam"]
        }
        assert_equals_brute_force(
            collect_sorted_rows(spam_lookalike_reviews(spark, data_dir)),
            texts,
            spam_by_id,
        )


def test_finds_pairs_at_similarity_threshold_across_text_lengths(spark):
    # Synthetic pairs that just meet the 0.8 Jaccard threshold. A near miss precedes each matching spam text by ID.
    texts, spam_by_id = [], {}
    for pair_id, union_size in enumerate([*range(6, 45), 400] * 10):
        vocabulary = [f"w{pair_id}x{i}" for i in range(union_size)]
        num_unshared = union_size // 5
        num_spam_only = pair_id // 40 % (num_unshared + 1)
        texts.append(" ".join(vocabulary[num_spam_only:]))
        spam_by_id[2 * pair_id + 1] = " ".join(
            vocabulary[: union_size - num_unshared + num_spam_only]
        )
        spam_by_id[2 * pair_id] = spam_by_id[2 * pair_id + 1] + " three more words"
    reviews_df = make_df(spark, [review("a", text) for text in texts], REVIEWS)
    labels_df = make_df(
        spark,
        [(label_id, None, text, True) for label_id, text in spam_by_id.items()],
        SPAM_LABELS,
    )
    assert_equals_brute_force(
        collect_sorted_rows(spam_lookalikes(reviews_df, labels_df)), texts, spam_by_id
    )


@pytest.mark.parametrize("choices", [10**9, 12])
def test_candidate_pairs_stay_bounded_for_templated_near_misses(
    spark, monkeypatch, choices
):
    # Synthetic texts from one template with five slots, each filled with one of `choices` words.
    rng = random.Random(choices)
    candidate_counts = []
    original_matches = lookalikes._matches
    template = " ".join(f"fixed{i}" for i in range(12))
    variants = [
        f"{template} "
        + " ".join(f"gap{slot}x{rng.randrange(choices)}" for slot in range(5))
        for _ in range(2_000)
    ]
    texts = variants[:1_001]
    spam_by_id = dict(enumerate(variants[1_000:]))

    def spy_on_matches(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_matches(candidates_df, *args)

    monkeypatch.setattr(lookalikes, "_matches", spy_on_matches)
    reviews_df = make_df(spark, [review("a", text) for text in texts], REVIEWS)
    labels_df = make_df(
        spark,
        [(label_id, None, text, True) for label_id, text in spam_by_id.items()],
        SPAM_LABELS,
    )
    assert_equals_brute_force(
        collect_sorted_rows(spam_lookalikes(reviews_df, labels_df)), texts, spam_by_id
    )
    assert sum(candidate_counts) < 50 * len(texts)


def make_small_vocabulary_texts(count):
    # Synthetic 20-word texts from a 60-word vocabulary. The first 30 each differ from a spam text by one word.
    rng = random.Random(count)
    vocabulary = [f"word{i}" for i in range(60)]
    samples = [rng.sample(vocabulary, 20) for _ in range(2 * count)]
    token_lists = [
        *([*tokens[1:], "other"] for tokens in samples[:30]),
        *samples[count:],
    ]
    return [" ".join(tokens) for tokens in token_lists], dict(
        enumerate(map(" ".join, samples[:count]))
    )


def run_spam_lookalikes(spark, texts, spam_by_id):
    reviews_df = make_df(spark, [review("a", text) for text in texts], REVIEWS)
    labels_df = make_df(
        spark,
        [(label_id, None, text, True) for label_id, text in spam_by_id.items()],
        SPAM_LABELS,
    )
    return collect_sorted_rows(spam_lookalikes(reviews_df, labels_df))


def test_prunes_candidates_that_share_rarest_tokens_by_chance(spark, monkeypatch):
    (texts, spam_by_id), candidate_counts, original_matches = (
        make_small_vocabulary_texts(600),
        [],
        lookalikes._matches,
    )

    def spy_on_matches(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_matches(candidates_df, *args)

    monkeypatch.setattr(lookalikes, "_matches", spy_on_matches)
    assert_equals_brute_force(
        run_spam_lookalikes(spark, texts, spam_by_id), texts, spam_by_id
    )
    assert sum(candidate_counts) < len(texts)


def test_splitting_buckets_and_member_lists_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "_SKETCH_TESTS_PER_COMPARISON", 1)
    monkeypatch.setattr(lookalikes, "_MEMBERS_PER_ROSTER", 3)
    texts, spam_by_id = make_small_vocabulary_texts(600)
    assert_equals_brute_force(
        run_spam_lookalikes(spark, texts, spam_by_id), texts, spam_by_id
    )
