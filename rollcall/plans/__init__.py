"""Job orchestration: file intake, load groups, archives and recovery drills."""
