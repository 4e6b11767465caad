"""Row-by-row SCD2 reference implementation in plain Python, used to validate the Spark jobs.

A version is a list [key, id, name, parent key, start, end, is_current]. New versions have None as their surrogate key.
"""

from collections import Counter, defaultdict

from starloom.schema import MAX_LENGTH, OPEN_END_DATE, VALIDITY_COLUMNS
from tests.tables import read_table


def trim(text):
    return text and text.strip(" ")


def to_version_records(rows, dimension):
    columns = (
        dimension.key,
        dimension.natural_key,
        dimension.name_column,
        dimension.parent.key,
        *VALIDITY_COLUMNS,
    )
    return [[row[column] for column in columns] for row in rows]


def get_current_keys(root, dimension):
    """Map each member name to the surrogate keys of its current versions."""
    keys = defaultdict(list)
    for row in read_table(root, dimension.table):
        if row["is_current"] and dimension.parent:
            keys[row[dimension.name_column]].append(row[dimension.key])
        elif row["is_current"] and row["dim_name"] == dimension.name:
            keys[row["member_name"]].append(row["member_key"])
    return keys


def count_candidates(landing_rows, dimension, parent_keys):
    """Count the landing rows for each valid (id, name, parent key) candidate."""
    id_source = dimension.id_column or dimension.name_source
    candidate_counts = Counter()
    for row in landing_rows:
        member_id, name = trim(row[id_source]), trim(row[dimension.name_source])
        if name is None or (member_id is None and not dimension.id_optional):
            continue
        if (
            len(member_id or "") <= MAX_LENGTH[id_source]
            and len(name) <= MAX_LENGTH[dimension.name_source]
        ):
            candidate_counts.update(
                (member_id, name, key)
                for key in parent_keys[trim(row[dimension.parent.name_source])]
            )
    return candidate_counts


def apply_batch(versions, candidates, load_date, null_safe=False):
    candidates_by_id = defaultdict(set)
    for candidate in candidates:
        candidates_by_id[candidate[0]].add(candidate)
    for version in versions:
        if (
            version[6]
            and version[1] is not None
            and candidates_by_id[version[1]] - {tuple(version[1:4])}
        ):
            version[5:] = load_date, False
    current_values = {
        tuple(version[1:4])
        for version in versions
        if version[6] and (null_safe or version[1] is not None)
    }
    return versions + [
        [None, *candidate, load_date, OPEN_END_DATE, True]
        for candidate in candidates
        if candidate not in current_values
    ]


def replay(versions, feed, dimension, parent_keys):
    for load_date in sorted({row["load_date"] for row in feed}):
        batch = [row for row in feed if row["load_date"] == load_date]
        versions = apply_batch(
            versions, count_candidates(batch, dimension, parent_keys), load_date
        )
    return versions


def mask_new_keys(versions, existing_versions):
    """Assert that surrogate keys are unique and new keys exceed all existing ones, then replace new keys with None."""
    existing_keys = {version[0] for version in existing_versions}
    keys = [version[0] for version in versions]
    max_existing_key = max(existing_keys, default=0)
    assert len(set(keys)) == len(keys)
    assert all(key in existing_keys or key > max_existing_key for key in keys)
    return [[key if key in existing_keys else None, *rest] for key, *rest in versions]
