"""Generic operators over DataFrames, parameterised by column names."""
