"""Plans that apply operators to the input tables. They return DataFrames and write no output."""
