"""Command line: analyse every uploaded one-number-per-line text file under a folder.

    python -m hurstlab INPUT OUTPUT [--q-min -10 --q-max 10 --q-count 101 ...]

Each text file under ``INPUT`` is one series in line order.  Accepted files get
one row ``file_name, n, n_scales, hurst, mse, r2, width`` in the Parquet table
written to ``OUTPUT``; a file with any bad line is rejected and has no row.
The q grid defaults to -10 .. 10 with 101 points; other settings default as
in :class:`~hurstlab.params.AnalysisParams`.
"""

from __future__ import annotations

import argparse
import dataclasses

from hurstlab.params import DEFAULT_PARAMS, WIDE_Q
from hurstlab.plans.upload_jobs import analyze_uploads
from hurstlab.session import get_session
from hurstlab.sources.uploads import read_text_files


def _boolean(text: str) -> bool:
    choices = {"true": True, "yes": True, "1": True, "false": False, "no": False, "0": False}
    if text.lower() not in choices:
        raise argparse.ArgumentTypeError(f"expected true or false, not {text!r}")
    return choices[text.lower()]


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m hurstlab", description=__doc__.splitlines()[0])
    p.add_argument("input", help="folder (or file) of uploaded text files")
    p.add_argument("output", help="where the Parquet results are written (replaced)")
    base = DEFAULT_PARAMS.with_(**WIDE_Q)
    for f in dataclasses.fields(base):
        kind = _boolean if f.type in (bool, "bool") else type(getattr(base, f.name))
        p.add_argument("--" + f.name.replace("_", "-"), type=kind, default=getattr(base, f.name))
    return p


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    names = [f.name for f in dataclasses.fields(DEFAULT_PARAMS)]
    try:
        params = DEFAULT_PARAMS.with_(**{n: getattr(args, n) for n in names})
    except ValueError as e:
        parser.error(str(e))
    spark = get_session()
    analyze_uploads(spark, read_text_files(spark, args.input), args.output, params)


if __name__ == "__main__":
    main()
