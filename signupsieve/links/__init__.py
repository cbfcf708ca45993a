"""Link analysis of accounts that share devices or IP addresses."""
