"""Generic DataFrame operators that Spark lacks, independent of the retail schema."""
