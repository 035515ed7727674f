from tremorlake.files import Location


def test_children_preserves_special_characters_in_names(spark, tmp_path):
    directory = Location(spark, str(tmp_path))
    assert directory.children() == (directory / "missing").children() == []

    names = ["a b", "a,b", "day=x%2Fy", "line\nbreak", "what?#"]
    for name in names:
        (tmp_path / name).mkdir()
    assert [child.name for child in directory.children()] == names
