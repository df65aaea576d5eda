SELECT * FROM message_objects
