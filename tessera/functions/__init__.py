"""Column expressions: tokenizers, positional field splitting, local-time
parsing and formatting, text formatting.  All are native Spark expressions,
so they stay inside whole-stage code generation."""
