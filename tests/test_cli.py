"""Tests for the command-line interface."""

import pytest

from cellfade import read_table
from cellfade.cli import COMMANDS, build_parser, main
from tests.support import plain
from tests.support.compare import assert_rows


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: cellfade {command}" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    parse = build_parser().parse_args
    stream_args = parse(
        "stream-fits --feed in --output out --poll-seconds 30 --conf a=b=c".split()
    )
    assert (
        stream_args.poll_seconds,
        stream_args.files_per_batch,
        stream_args.conf,
    ) == (30, 1_000, [("a", "b=c")])
    assert parse("upsert --readouts in --feeds jan feb --output out".split()).feeds == [
        "jan",
        "feb",
    ]
    assert (
        parse("upsert --readouts in --feeds jan --output out --rebuild".split()).rebuild
        is True
    )


def test_job_uses_custom_thresholds(spark, tiny, tmp_path):
    inputs = {
        "--readouts": "readouts",
        "--field-matrix": "field_corr",
        "--lab-matrix": "lab_corr",
    }
    options = [f"{option}={tiny.path(name)}" for option, name in inputs.items()]
    assert (
        main(
            [
                "histogram-features",
                *options,
                f"--output={tmp_path}",
                "--corr-lim=0.9",
                "--colin-lim=0.95",
            ]
        )
        == 0
    )
    groups = plain.groups(*plain.supplied_matrices(tiny), corr_lim=0.9, colin_lim=0.95)
    output_df = read_table(spark, str(tmp_path / "histogram_features"))
    assert_rows(output_df, plain.build_feature_table(tiny.table("readouts"), groups))


def test_analysis_is_printed_or_written_to_table(spark, tiny, tmp_path, capsys):
    command = ["analyse", "--name=fit_quality_report", f"--data={tiny}"]
    assert main(command) == 0
    assert "n_fitted" in capsys.readouterr().out
    assert main([*command, f"--output={tmp_path}"]) == 0
    assert main(["compact", f"--table={tmp_path}/fit_quality_report"]) == 0
    assert read_table(spark, str(tmp_path / "fit_quality_report")).count() == 22
    assert main(["unused-folders", f"--table={tmp_path}/fit_quality_report"]) == 0
    assert capsys.readouterr().out == f"{tmp_path}/fit_quality_report/v000001\n"


def test_invalid_input_prints_error_and_returns_exit_code_2(
    spark, tiny, tmp_path, capsys
):
    assert (
        main(["fit", f"--readouts={tiny.path('vehicles')}", f"--output={tmp_path}"])
        == 2
    )
    assert "cannot be read as readouts" in capsys.readouterr().err
    assert main(["analyse", "--name=everything", f"--data={tiny}"]) == 2
    assert "choose from approx_global_spearman" in capsys.readouterr().err
