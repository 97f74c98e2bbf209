"""DataFrame-in, DataFrame-out operators: interval merging, stay parsing,
fraud and sequence detection, aggregates, joins and sorts, word counts,
partitioned-log bookkeeping and keyed-table mutations."""
