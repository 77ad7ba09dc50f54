"""End-to-end jobs: the fake-news job, the news feature grid and the phishing job."""
