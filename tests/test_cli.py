from courtledger import schemas
from courtledger.cli import main
from tests.builders import at, frame, build_game_lines, nightly_line, page, season_line
from tests.compare import to_tuples


def create_folder_with_file(path, text):
    path.mkdir()
    (path / "delivered.txt").write_text(text)
    return str(path)


def test_ingests_files_computes_ratings_and_links_players(
    spark, warehouse, tmp_path, capsys
):
    def run_cli(*args):
        main([*args, "--warehouse", warehouse.root], spark)

    nightly_dir = create_folder_with_file(
        tmp_path / "nightly", page(*(nightly_line(**row) for row in build_game_lines()))
    )
    run_cli(
        "nightly",
        nightly_dir,
        create_folder_with_file(tmp_path / "totals", page(season_line("Stone, Ari"))),
    )
    assert "advanced_stats" in capsys.readouterr().out
    assert warehouse.advanced_stats.read().count() == len(build_game_lines())

    roster_csv = (
        "id,full_name,first_name,last_name,is_active\n7,No101 Player,No101,Player,1"
    )
    run_cli("import-roster", create_folder_with_file(tmp_path / "roster", roster_csv))
    linked_df = warehouse.box_scores.read().filter("player_id = 7")
    assert to_tuples(linked_df.select("row_id")) == [("202304157",)]


def test_register_does_not_print_api_keys(spark, warehouse, tmp_path, capsys):
    # The email address is synthetic.
    frame(spark, schemas.SIGNUPS, [(1, at(), "a@example.test")]).write.parquet(
        f"{tmp_path}/new"
    )
    main(["register", f"{tmp_path}/new", "--warehouse", warehouse.root], spark)
    ((api_key,),) = to_tuples(warehouse.api_keys.read().select("api_key"))
    stdout = capsys.readouterr().out
    assert "created" in stdout
    assert api_key not in stdout


def test_lists_queries_and_writes_query_output(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert "team_possessions" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "team_possessions",
            str(data_root / "sf0.001"),
            "--output",
            output_path,
        ],
        spark,
    )
    assert not spark.read.parquet(output_path).isEmpty()
