SELECT role_key, role_name FROM realm_role WHERE role_name IN ('Member', 'Observer', 'Organizer', 'Owner', 'Affiliate', 'Assistant', 'Instructor', 'Librarian', 'Student', 'access', 'maintain')
