"""Machine learning models trained on domain names, DNS records and verdicts."""
