"""Sources and sinks: archive files, stored tables and leaderboard exports."""
