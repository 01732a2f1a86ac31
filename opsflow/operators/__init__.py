"""DataFrame operators that Spark lacks, designed to avoid data skew from hot keys."""
