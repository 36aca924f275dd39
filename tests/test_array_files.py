"""Large JSON arrays cut into ranges, against Python's own parser."""

import json
import random

import pytest
from hopvault.sources import arrays

RND = random.Random(4)


def made(depth=0):
    """A made-up JSON value full of brackets, commas, quotes and backslashes."""
    kind = RND.randrange(7 if depth < 3 else 5)
    if kind < 3:
        return "".join(RND.choices('[]{},:"\\ é漢\n😀', k=RND.randint(0, 12)))
    if kind < 5:
        return RND.choice([None, True, 1.5, -3, 10**20])
    return [made(depth + 1) for _ in range(RND.randint(0, 4))] if kind == 5 else {str(made(3)): made(depth + 1) for _ in range(RND.randint(0, 4))}


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 1 << 20])
def test_every_range_finds_its_elements(spark, tmp_path, range_bytes):
    values = {f"{i}.json": [made() for _ in range(n)] for i, n in enumerate((0, 1, 40))}
    for i, (name, value) in enumerate(values.items()):
        (tmp_path / name).write_text(" \n" + json.dumps(value, ensure_ascii=i < 2, indent=i) + "\n", encoding="utf-8")
    rows = arrays.read_array_files(spark, str(tmp_path), range_bytes).collect()
    for name, value in values.items():
        found = sorted((r.pos, r.raw) for r in rows if r.path.endswith(f"/{name}"))
        assert [pos for pos, _ in found] == list(range(len(value))) and [json.loads(raw) for _, raw in found] == value


@pytest.mark.parametrize("text", ["", " ", "{}", '{"a": [1]}', "[1", "[1,]", "[,1]", "[1] [2]", "[1] 2", "1 [2]", "[1 2]", '["a]', "[1}", "[1]]", '"[1]"', "[1],", "[[1]", "[{]}]"])
def test_other_files_are_named(tmp_path, text):
    path = tmp_path / "20260301_data.json"
    path.write_text(text)
    for length in (2, 100):
        found, state = [], (0, 0, False, 0)
        with pytest.raises((arrays.ArrayFileError, ValueError)) as error:
            for start in range(0, max(1, len(text)), length):
                quotes, depth, opened, pos = state
                found += [raw for _, _, raw in arrays.elements(str(path), len(text), start, length, quotes % 2 == 1, depth, opened, pos)]
                _, _, _, more, blank, steps, commas = arrays.summary(str(path), len(text), start, length)
                state = quotes + more, depth + steps[quotes % 2], opened or not blank, pos + dict(commas[quotes % 2]).get(1 - depth, 0)
            json.loads(f"[{','.join(found)}]")
            assert all(json.loads(f"[{raw},0]")[1:] == [0] for raw in found)
        assert isinstance(error.value, json.JSONDecodeError) or "20260301_data.json" in str(error.value)
