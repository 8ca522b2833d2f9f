SELECT site_id,
       bool_or(registration = 'sakai.resources') AS Resources,
       bool_or(registration = 'sakai.announcements') AS Announcements,
       bool_or(registration = 'sakai.messages') AS Messages,
       bool_or(registration = 'sakai.iframe') AS WebContent,
       bool_or(registration = 'sakai.dropbox') AS DropBox,
       bool_or(registration = 'sakai.mail') AS Mail,
       bool_or(registration = 'sakai.dashboard') AS Dashboard,
       bool_or(registration = 'sakai.schedule') AS Schedule,
       bool_or(registration = 'sakai.syllabus') AS Syllabus,
       bool_or(registration = 'sakai.assignment') AS Assignments,
       bool_or(registration = 'sakai.news') AS News,
       bool_or(registration = 'sakai.basiclti') AS LTITool,
       bool_or(registration = 'sakai.lessonbuildertool') AS LessonBuilder,
       bool_or(registration = 'sakai.mneme') AS TestCenter,
       bool_or(registration = 'sakai.rwiki') AS Wiki,
       bool_or(registration = 'sakai.gradebook') AS Gradebook,
       bool_or(registration = 'sakai.forums') AS Forums,
       bool_or(registration = 'sakai.chat') AS Chat,
       bool_or(registration = 'sakai.poll') AS Poll,
       bool_or(registration = 'sakai.iTunesU') AS iTunesU,
       bool_or(registration = 'sakai.melete') AS Modules,
       bool_or(registration = 'sakai.podcasts') AS PodCast,
       bool_or(registration = 'local.dissertation') AS GradTool,
       bool_or(registration = 'sakai.signup') AS SignUp,
       bool_or(registration = 'osp') AS Portfolio,
       bool_or(registration = 'sakai.rsf.evaluation') AS Evaluation
FROM site_tool GROUP BY site_id
