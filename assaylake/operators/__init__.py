"""Table operators: ``DataFrame -> DataFrame`` steps parameterized by column names."""
