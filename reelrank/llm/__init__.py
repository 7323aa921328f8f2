"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Operators take DataFrames with a bigint `doc_id` and a string `text` column. Unless documented otherwise:

- null text is treated as an empty string, and empty input produces empty output;
- every row is processed, so duplicate input rows produce duplicate output rows;
- other columns pass through, and an output column overwrites an input column of the same name;
- each text is loaded in full, so task memory scales with the longest text, not with partition size.

Nothing else in `reelrank` imports this package.
"""
