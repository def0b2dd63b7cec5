"""``DataFrame -> DataFrame`` building blocks of the schedule pipeline."""
