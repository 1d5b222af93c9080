import random

import pytest

from aislewise.llm.line_dedup import dedup_lines
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, generate_prose


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_line_dedup(texts, max_edits):
    seen, results = set(), []
    for text in texts:
        output_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= max_edits
            )
            if not line.strip():
                output_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(edit_distance(line, other) <= max_edits for other in candidates):
                n_near += 1
            else:
                output_lines.append(line)
            seen.add(line)
        results.append(("\n".join(output_lines), n_exact, n_near))
    return results


def generate_near_duplicate_texts(max_length):
    rng = random.Random(max_length)
    alphabet = "abé😀 "
    base_lines = [
        "".join(rng.choices(alphabet, k=length)) for length in range(1, max_length + 1)
    ]

    def apply_random_edits(line):
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randrange(2) :]
            )
        return line

    return [
        "\n".join(apply_random_edits(rng.choice(base_lines)) for _ in range(8))
        for _ in range(50)
    ]


@pytest.mark.parametrize(("max_edits", "longest"), [(0, 10), (1, 42), (2, 16)])
def test_dedup_lines_matches_brute_force(spark, like_large_data, max_edits, longest):
    texts = generate_near_duplicate_texts(longest)

    deduped_df = dedup_lines(make_documents_df(spark, texts), max_edits)

    expected = brute_force_line_dedup(texts, max_edits)
    assert (
        collect_sorted_by_id(deduped_df, "text", "n_exact_removed", "n_near_removed")
        == expected
    )
    assert (sum(n_near for *_, n_near in expected) > 50) == (max_edits > 0)


def test_handles_edge_cases_long_lines_and_hot_keys(spark, like_large_data):
    long_line = generate_prose(1, 30_000)
    two_edit_variant = f"X{long_line[1:-1]}!"
    rows = [
        (None, "shared line\nonly without an id"),
        (1, None),
        (2, ""),
        (3, "shared line\n\n \nshared line\n\nshared lime"),
        (4, "sent twice"),
        (4, "sent twice"),
        (5, long_line),
        (6, f"{long_line[:100_000]}{long_line[100_001:]}"),
        (7, two_edit_variant),
        *((doc_id, "shared line") for doc_id in range(10, 610)),
    ]

    texts = collect_sorted_by_id(dedup_lines(make_documents_df(spark, rows)), "text")

    assert texts[:5] == [None, "", "shared line\n\n \n", "sent twice", "sent twice"]
    assert texts[5:] == [
        long_line,
        "",
        two_edit_variant,
        *[""] * 600,
        "only without an id",
    ]
